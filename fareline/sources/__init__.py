"""Readers and writers: landed batches, the legacy CSV release, the fact table,
the audit log and JDBC targets."""
