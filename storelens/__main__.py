from storelens.cli import main

raise SystemExit(main())
