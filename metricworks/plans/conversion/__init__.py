"""E-commerce conversion experiments: the event log, enrolment checks and A/B test results."""
