-- The most specific valid block of every covered address in the events or on the topic.
WITH texts AS (
    SELECT ip FROM request_events
    UNION SELECT ip FROM decoded_messages
    UNION SELECT split_part(cidr, '/', 1) FROM network_blocks
), numbers AS (
    SELECT ip, ((octet[1] * 256 + octet[2]) * 256 + octet[3]) * 256 + octet[4] AS address
    FROM (SELECT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS octet FROM texts)
    WHERE regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}') AND list_max(octet) <= 255
), ranges AS (
    SELECT network_blocks.*,
           1::BIGINT << (32 - split_part(cidr, '/', 2)::INT) AS size,
           address - address % size AS lowest
    FROM network_blocks
    JOIN numbers ON ip = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/([0-2]?\d|3[0-2])')
)
SELECT ip, cidr, owner_name, is_trusted
FROM numbers
JOIN ranges ON address >= lowest AND address < lowest + size
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY size, block_id) = 1
