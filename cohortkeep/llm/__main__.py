from cohortkeep.cli import main
from cohortkeep.jobs import discover_jobs
from cohortkeep.llm import reports

if __name__ == "__main__":
    main(jobs=discover_jobs(reports))
