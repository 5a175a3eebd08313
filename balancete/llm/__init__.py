"""Text preprocessing for language model training: extraction, scoring, deduplication, mixing and sharding.

Operators expect documents with the columns `doc_id` (an integer) and `text`. Other columns may have any
name. Columns added by an operator overwrite input columns of the same name.
"""

from balancete.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
