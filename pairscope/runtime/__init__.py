"""What every job needs around it: a session, shared folders and size checks."""
