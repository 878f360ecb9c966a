"""Web archive (WARC) writing and corruption-tolerant reading."""
