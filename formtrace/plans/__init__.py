"""The batch jobs that build, correct, publish and serve the stored tables."""
