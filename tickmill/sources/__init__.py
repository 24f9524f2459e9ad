"""Readers and writers: table folders, topic exports, Kafka, price tables, crawl archives."""
