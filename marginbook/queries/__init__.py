"""Built-in jobs that read a folder of input tables, each a function of ``(spark, data_dir)``.

Jobs that write data accept an ``output`` folder, which defaults to a scratch folder that lasts for
the lifetime of the Spark application. The ``sql`` folder has reference SQL for most jobs.
"""
