SELECT ticket_id, creation_date, creation_hour FROM raw_derived
