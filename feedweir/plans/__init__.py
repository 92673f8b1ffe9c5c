"""End-to-end batch jobs that compose sources, operators and sinks."""
