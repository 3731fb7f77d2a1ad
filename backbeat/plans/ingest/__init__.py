"""Ingestion jobs for the topic, the raw history and the text log of served predictions."""
