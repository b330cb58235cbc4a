event_id, event_time, user_id, session_id, event_type, page, product_id, category, device_type, country, price, quantity
