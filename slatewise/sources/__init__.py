"""Readers and writers for raw tables, uploaded sheets, feed responses, request logs, exports and the feature store."""
