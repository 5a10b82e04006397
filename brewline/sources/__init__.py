"""Order and message sources: stored tables, replays, topics and sharded streams."""
