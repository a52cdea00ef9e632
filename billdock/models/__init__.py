"""Models trained on reviewed bills. Results are deterministic regardless of input partitioning."""
