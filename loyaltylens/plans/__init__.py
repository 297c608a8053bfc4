"""End-to-end jobs: the recommender build, evaluations and the per-report jobs."""
