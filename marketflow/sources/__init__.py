"""Data input and output: datasets, brokers, sinks, stored tables and replays."""
