"""DataFrame-to-DataFrame business logic, shared by the batch and the streaming jobs."""
