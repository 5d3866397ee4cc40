SELECT msg_offset, try(decode(value)) AS payload FROM topic_messages
