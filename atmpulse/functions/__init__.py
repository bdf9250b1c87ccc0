"""Column expressions shared by the jobs."""

from atmpulse.functions.buckets import (RunWindow, bucket_label, floor_to_bucket,
                                        ntz_literal)
from atmpulse.functions.outcome import classify_outcome, is_approved

__all__ = ["RunWindow", "bucket_label", "classify_outcome", "floor_to_bucket",
           "is_approved", "ntz_literal"]
