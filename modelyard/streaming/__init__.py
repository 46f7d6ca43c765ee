"""Structured Streaming jobs that read Parquet files from landing directories.

Each job takes a warehouse and a streaming DataFrame, and returns a writer that is ready to start::

    tables = Warehouse(spark, data_dir, output_dir)
    requests = landing.read_landing_stream(spark, "predict_requests", folder)
    serving.answer_requests(tables, requests).trigger(processingTime="1 minute").start()
"""
