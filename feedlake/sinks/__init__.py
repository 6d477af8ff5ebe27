"""Writers at the end of a job: text folders, topics, Avro files, named objects."""
