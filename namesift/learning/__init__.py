"""Machine learning jobs based on DNS traffic and analyst verdicts."""
