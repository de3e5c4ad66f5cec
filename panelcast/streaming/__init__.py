"""Tables maintained incrementally from Structured Streaming sources.

None of these streams uses a watermark: sources can correct bars years later, and those rows must
still be applied. The final tables do not depend on batch boundaries, arrival order or restarts.
"""
