"""End-to-end jobs: tidy pipelines, election analyses, quality checks, polls, models."""
