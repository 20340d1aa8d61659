"""Run a corpus job from the command line: ``python -m tickloom.llm JOB DATA_DIR OUTPUT``."""

import argparse

from tickloom.llm.jobs import JOBS, sharded_documents
from tickloom.session import get_session

parser = argparse.ArgumentParser(
    prog="tickloom.llm", description="Text-corpus jobs on Spark."
)
commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
for name, job in JOBS.items():
    command = commands.add_parser(name, help=job.__doc__.splitlines()[0])
    command.add_argument(
        "data_dir", help="the folder that holds documents.parquet or embeddings.parquet"
    )
    command.add_argument("output", help="a new folder for the result")
options = parser.parse_args()

if JOBS[options.job] is sharded_documents:
    sharded_documents(get_session(), options.data_dir, options.output)
else:
    JOBS[options.job](get_session(), options.data_dir).write.parquet(options.output)
