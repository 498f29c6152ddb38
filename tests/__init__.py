import os

# The brute-force checks multiply many small matrices; multithreading only slows them down while Spark is running.
os.environ.setdefault("OMP_NUM_THREADS", "1")
