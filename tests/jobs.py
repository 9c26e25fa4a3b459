from topicpulse.plans.catalog import JOBS

__all__ = ["JOBS"]
