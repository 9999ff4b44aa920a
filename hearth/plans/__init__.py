"""The registry's jobs: each public function takes (spark, base_dir) — the folder that
holds the exam tables — and returns the job's result DataFrame. Jobs that must leave a
table behind write it under the session's output folder (see ``hearth.session``)."""
