"""Writers: the stored detection table, report snapshots and relational sinks."""
