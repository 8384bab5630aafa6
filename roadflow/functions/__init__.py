"""Column expressions used by the roadflow jobs."""

from roadflow.functions import kv, readings, requests, scoring, speed, split, text, time

__all__ = ["kv", "readings", "requests", "scoring", "speed", "split", "text", "time"]
