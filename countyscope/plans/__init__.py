"""End-to-end jobs as DataFrame plans; where a result can be stated in SQL, DuckDB SQL for it sits beside the job."""
