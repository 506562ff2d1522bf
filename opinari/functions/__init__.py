"""Column expressions used by the jobs: text cleaning, feature hashing, request checks."""
