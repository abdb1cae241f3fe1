"""Structured Streaming jobs that update stored tables as files arrive.

No job sets a watermark, because stays can arrive months late and must still be counted. Where this
would cause unbounded state growth, the job uses the stored table instead of the state store.
"""
