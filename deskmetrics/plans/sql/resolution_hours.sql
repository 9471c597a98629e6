SELECT ticket_id, creation_date, resolution_date, resolution_time_hours FROM raw_derived
