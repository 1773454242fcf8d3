"""DataFrame-to-DataFrame operators; stateless ones work on batch and streaming input alike."""
