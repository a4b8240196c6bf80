"""Structured Streaming jobs that keep the task log and live boards current as data lands."""
