"""Structured Streaming jobs over landed reading files.

Each job reads the landing folder as a file stream, applies the silver rules, and keeps
its result current with exactly-once state in a checkpoint folder. Run with
`trigger(availableNow=True)` after each delivery (the default here), or continuously.
"""
