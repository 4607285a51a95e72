"""What jobs need from the cluster: a session, its file system and reliable scratch space."""
