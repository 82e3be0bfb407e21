"""Readers, decoders and writers: declared schemas, raw topic decoding, snapshots."""
