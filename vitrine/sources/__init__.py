"""Table readers, canonical inputs, exports and stored state."""
