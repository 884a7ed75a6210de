"""The stage feed: conforming raw changes, streaming them in, and views over what has landed."""
