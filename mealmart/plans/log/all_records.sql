-- The records of both senders, numbered anew so that none shares its place with another.
SELECT * REPLACE (2 * sequence_number AS sequence_number) FROM order_records
UNION ALL BY NAME
SELECT * REPLACE (2 * sequence_number + 1 AS sequence_number) FROM relay_records
