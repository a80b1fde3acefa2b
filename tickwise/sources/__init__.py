"""Topic sources and sinks: Kafka, or Kafka-shaped Parquet folders for replay."""
