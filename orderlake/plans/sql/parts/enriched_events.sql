WITH parsed AS ${parsed_events}
SELECT * FROM ${records_of_events}
