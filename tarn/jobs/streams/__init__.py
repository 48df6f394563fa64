"""Streaming jobs that replay the archived click topic and the trip deliveries."""
