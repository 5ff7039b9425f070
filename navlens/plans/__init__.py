"""Jobs over a folder of input tables.

``navlens.plans.data.FundData`` composes the operators lazily over one folder;
``navlens.plans.pipelines`` runs and writes the multi-table jobs;
``navlens.plans.jobs`` exposes one ``(spark, data_dir) -> DataFrame`` function
per report.
"""
