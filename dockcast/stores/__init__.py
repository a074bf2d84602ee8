"""Tables that persist across runs, and their merge logic."""
