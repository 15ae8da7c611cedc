SELECT h.*, job FROM hired_employees h JOIN jobs j ON j.id = job_id
