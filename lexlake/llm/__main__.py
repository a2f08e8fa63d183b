from lexlake.cli import main
from lexlake.jobs import collect_jobs
from lexlake.llm import jobs

main(jobs=collect_jobs([jobs]))
