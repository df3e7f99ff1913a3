-- One row per top-level member of each payload that is a JSON object; of a repeated name, the last.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM order_records),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS document FROM texts),
members AS (
    SELECT shard_id, sequence_number, arrival_ts,
           unnest(json_keys(document)) AS name,
           unnest(json_extract(document, '$.*')) AS member,
           generate_subscripts(json_keys(document), 1) AS place
    FROM documents
    WHERE json_type(document) = 'OBJECT'
)
SELECT shard_id, sequence_number, arrival_ts, name,
       coalesce(json_type(member), 'NULL') AS kind,
       json_extract_string(member, '$') AS text
FROM members
QUALIFY place = max(place) OVER (PARTITION BY shard_id, sequence_number, name)
