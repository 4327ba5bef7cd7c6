"""Tables maintained incrementally by Structured Streaming.

Corrections arrive weeks late and must not be dropped, so no watermarks are used. Unbounded state is
therefore kept in persisted tables; Spark's state store only holds naturally bounded state.
"""
