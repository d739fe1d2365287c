"""Readers and writers: landed statuses, feed lines, topic logs (files or Kafka), text exports."""
