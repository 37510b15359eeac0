-- with: state_vectors
SELECT * REPLACE (regexp_replace(nullif(callsign, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS callsign)
FROM state_vectors
