"""Pipeline orchestration: the lazy model graph and the staged, restartable refresh."""
