"""Import jobs run as workbooks land, with checkpointed, replay-safe progress."""
