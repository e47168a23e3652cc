"""The feed operators driven by Structured Streaming."""
