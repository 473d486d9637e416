SELECT partition_no, offset_no, arrived_at,
       octet_length(payload)::INT AS payload_bytes, try(decode(payload)) AS payload_text
FROM topic_messages
