"""End-to-end jobs: each reads the shop tables under a folder and returns a DataFrame."""
