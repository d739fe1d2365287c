-- Records of topic Twitter whose payload has more than 50 bytes.
SELECT topic, "partition", "offset", value
FROM topic_records
WHERE topic = 'Twitter' AND octet_length(value) > 50
