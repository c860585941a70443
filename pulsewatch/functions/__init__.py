"""Column expressions shared by every job: time, JSON decoding, alert text, delivery outcome."""
