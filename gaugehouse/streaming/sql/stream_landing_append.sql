SELECT subscription_name, message_id, publish_time, data, attributes FROM landing
