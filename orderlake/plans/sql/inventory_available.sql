SELECT product_id, id, quantity, reserved, quantity::BIGINT - reserved AS available FROM inventory
