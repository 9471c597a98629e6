SELECT ticket_id, creation_date, creation_day FROM raw_derived
