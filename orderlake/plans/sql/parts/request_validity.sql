SELECT request_id, is_valid FROM ${checked_requests}
