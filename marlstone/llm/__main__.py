from marlstone.cli import main
from marlstone.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
