SELECT job_id, department_id FROM @shared_pair_hires
