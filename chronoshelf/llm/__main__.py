"""Run a corpus job from the command line: `python -m chronoshelf.llm JOB DATA_DIR`."""

import inspect

from chronoshelf.__main__ import main
from chronoshelf.llm import jobs

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}

if __name__ == "__main__":
    main(jobs=JOBS)
